WITH {{review_counts}}
FROM counted
