WITH fenced AS (${rolling_iqr_fences})
${outlier_verdicts}
