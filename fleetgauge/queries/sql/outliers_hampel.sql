WITH fenced AS (${hampel_fences})
${outlier_verdicts}
