-- Silver trials with the start read as a date.
SELECT *, CASE WHEN regexp_full_match(start_date, ' *\d{4}-\d\d?(-\d\d?)? *')
               THEN try_strptime(trim(start_date), ['%Y-%m-%d', '%Y-%m'])
               WHEN regexp_full_match(start_date, ' *[A-Za-z]+ \d{4} *')
               THEN try_strptime(trim(start_date), '%B %Y') END::DATE AS started_on
FROM trials_bronze_to_silver
