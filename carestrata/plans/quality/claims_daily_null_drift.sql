-- Each day's share of missing cells per column against that of all other days.
WITH days AS (
    SELECT drop_date, column_name, count(*) AS row_count, count(*) FILTER (is_missing) AS missing_count
    FROM feed_cells
    GROUP BY ALL
), compared AS (
    SELECT this.*, 100 * this.missing_count / this.row_count AS missing_pct,
           100 * sum(other.missing_count) / sum(other.row_count) AS baseline_pct
    FROM days this LEFT JOIN days other ON other.column_name = this.column_name AND other.drop_date <> this.drop_date
    GROUP BY ALL
)
SELECT *, coalesce(round(missing_pct - baseline_pct, 9) > 10, false) AS drifted FROM compared
