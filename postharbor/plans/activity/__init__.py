"""Author activity queries: first deliveries, bursts, hashtags, threads and influence."""
