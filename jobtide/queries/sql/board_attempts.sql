-- The distinct responses, with the results of the good ones.
SELECT * EXCLUDE (body),
       if(attempt_no <= 11 AND json_type(try_cast(body AS JSON), '$.results') = 'ARRAY',
          json_extract(body, '$.results')::JSON[], NULL) AS results
FROM (SELECT DISTINCT * FROM board_responses)
