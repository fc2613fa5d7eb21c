WITH fenced AS (${global_zscore_fences})
${outlier_verdicts}
