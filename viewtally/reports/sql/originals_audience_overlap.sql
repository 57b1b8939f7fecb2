WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY display_name) AS accounts
    FROM (SELECT DISTINCT adobe_tracking_id, display_name FROM ${on_demand})
    WHERE display_name IN (SELECT lower(program) FROM original_programs)
)
SELECT *, shared_accounts / (accounts_a + accounts_b - shared_accounts) AS overlap
FROM (SELECT a.display_name AS program_a, b.display_name AS program_b, a.accounts AS accounts_a,
             b.accounts AS accounts_b, count(*) AS shared_accounts
      FROM audiences AS a JOIN audiences AS b USING (adobe_tracking_id)
      WHERE a.display_name < b.display_name
      GROUP BY ALL)
