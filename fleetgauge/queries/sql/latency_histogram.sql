WITH capped AS (
    SELECT least(ms, quantile_cont(ms, 0.99) OVER ()) AS ms FROM (${latency_values}) WHERE component = 'e2e_ms'
), binned AS (
    SELECT if(min(ms) OVER () = max(ms) OVER (), 0.5, 0) AS pad, min(ms) OVER () - pad AS lo,
        (max(ms) OVER () + pad - lo) / 30 AS w, least(floor((ms - lo) / w + 1e-9), 29) AS bin
    FROM capped
)
SELECT bin::INT AS bin, lo + bin * w AS bin_lo, lo + (bin + 1) * w AS bin_hi, count(pad) AS n
FROM (SELECT *, unnest(range(30)) AS bin FROM (SELECT DISTINCT lo, w FROM binned))
LEFT JOIN binned USING (lo, w, bin)
GROUP BY ALL
