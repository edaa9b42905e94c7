regexp_replace(feature ->> '$.properties.c_arinsee', '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
