CASE WHEN @comma_number($1) % 1 = 0 AND abs(@comma_number($1)) <= 2 ** 53 THEN @comma_number($1)::BIGINT END
