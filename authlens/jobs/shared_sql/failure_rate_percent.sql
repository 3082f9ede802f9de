((20000 * count(*) FILTER (status = 'failure') + count(*)) // (2 * count(*))) / 100
