WITH fenced AS (${global_iqr_fences})
${outlier_verdicts}
