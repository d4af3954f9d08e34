-- Groups of accounts, by following shared emails and phones as far as they lead.
WITH RECURSIVE accounts AS {{ride/newest_customers}},
contacts (id, contact) AS (
    SELECT id, 'email ' || translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM accounts
    WHERE trim(email, ' ') != ''
    UNION ALL
    SELECT id, 'phone ' || regexp_replace(phone_number, '[^0-9]', '', 'g')
    FROM accounts
    WHERE regexp_matches(phone_number, '[1-9]')
),
links AS (SELECT DISTINCT a.id, b.id AS other FROM contacts AS a JOIN contacts AS b USING (contact)),
reached AS (
    SELECT id, id AS origin FROM accounts
    UNION
    SELECT other, origin FROM reached JOIN links USING (id) WHERE origin < other
)
SELECT id AS customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY id
