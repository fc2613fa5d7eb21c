SELECT *, 100 * lost / greatest("stored" + lost, 1) AS loss_pct
FROM (
    SELECT kind, count(*) AS occurrences, row_number() OVER (ORDER BY count(*) DESC, kind) AS kind_rank,
        (SELECT count(*) FROM (${stored_readings})) AS "stored",
        (SELECT coalesce(sum(lost), 0)::BIGINT FROM quality_event) AS lost
    FROM (${all_events}) GROUP BY kind
)
