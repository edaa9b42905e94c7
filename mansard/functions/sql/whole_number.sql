CASE WHEN @number($1) % 1 = 0 AND abs(@number($1)) <= 2 ** 53 THEN @number($1)::BIGINT END
