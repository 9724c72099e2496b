-- An expression: a row's rank in the window by_value, with ties sharing their mean rank.
(rank() OVER by_value + count(*) OVER by_value) / 2
