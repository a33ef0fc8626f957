"""Investigation tools: risk factors, work queues, case reports and investigator feedback."""
