"""DataFrame operators: cleaning rules, the radius join, nearest neighbours,
quantiles and graph components."""
