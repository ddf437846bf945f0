SELECT * EXCLUDE (recency) FROM ${ranked_repayments} WHERE recency = 1
