-- One row per public holiday.
WITH answers AS (
    SELECT fetch_id, try_cast(response_text AS JSON) AS answer FROM holiday_payloads WHERE http_status = 200
), lists AS (
    SELECT fetch_id, if(json_type(item) = 'ARRAY', json_extract(item, '$[*]'), [item]) AS items
    FROM (SELECT *, json_extract(answer, '$.response.body.items.item') AS item FROM answers)
    WHERE try_cast(answer ->> '$.response.body.totalCount' AS DOUBLE) <> 0
), entries AS (
    SELECT fetch_id, entry_no, entry ->> 'locdate' AS digits, entry ->> 'dateName' AS holiday_name,
           entry ->> 'isHoliday' AS flag, try_strptime(digits, '%Y%m%d')::DATE AS holiday_date
    FROM (SELECT fetch_id, unnest(items) AS entry, generate_subscripts(items, 1) AS entry_no FROM lists)
)
SELECT holiday_date, holiday_name, 1 AS is_holiday
FROM entries
WHERE flag = 'Y' AND regexp_full_match(digits, '[0-9]{8}') AND holiday_date IS NOT NULL AND holiday_name <> ''
QUALIFY row_number() OVER (PARTITION BY holiday_date ORDER BY fetch_id, entry_no) = 1
