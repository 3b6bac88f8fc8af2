-- The flags in each payload. Of repeated keys the last counts.
-- uses: strict_payloads
WITH members AS (
    SELECT datastring,
           arg_max(member.value, member.id) FILTER (member.key = 'status') ->> '$' AS status,
           arg_max(member.value, member.id) FILTER (member.key = 'status masks') AS masks
    FROM strict_payloads, json_each(payload) member
    GROUP BY datastring
), entries AS (
    SELECT datastring,
           entry.key AS state,
           try_cast(regexp_extract(arg_max(entry.value, entry.id) ->> '$', '^-?\d+$') AS BIGINT) AS mask,
           try_cast(regexp_extract(any_value(status), '^-?\d+$') AS BIGINT) AS status
    FROM members, json_each(masks) entry
    WHERE json_type(masks) = 'OBJECT'
    GROUP BY datastring, entry.key
)
SELECT *, ((mask & status) > 0)::INTEGER AS active FROM entries
