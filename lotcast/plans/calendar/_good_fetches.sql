-- The holiday fetches that gave a well-formed answer.
SELECT fetch_id, answer, json_extract(answer, '$.response.body.totalCount')::DOUBLE AS total_count
FROM (SELECT fetch_id, try_cast(response_text AS JSON) AS answer FROM holiday_payloads WHERE http_status = 200)
WHERE json_type(answer, '$.response.body.totalCount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
