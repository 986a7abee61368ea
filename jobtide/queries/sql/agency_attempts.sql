-- The distinct responses, with the results of the good ones.
SELECT * EXCLUDE (body),
       if(json_type(try_cast(body AS JSON), '$.resultats') = 'ARRAY',
          json_extract(body, '$.resultats')::JSON[], NULL) AS results
FROM (SELECT DISTINCT * FROM agency_responses)
