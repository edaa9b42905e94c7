CASE WHEN regexp_full_match($1, '[1-9][0-9]{0,2}([ \x{A0}\x{202F}][0-9]{3}){1,4}([.,][0-9]+)?')
         THEN regexp_replace($1, '[ \x{A0}\x{202F}]', '', 'g')
     WHEN regexp_full_match($1, '[1-9][0-9]{0,2}(\.[0-9]{3}){1,4},[0-9]+') THEN replace($1, '.', '')
     ELSE $1 END
