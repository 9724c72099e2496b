-- An aggregate: the ROC area by the rank-sum formula, over rows with label and mid_rank.
(sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0)
