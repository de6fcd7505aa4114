"""End-to-end jobs, one function per job taking (spark, source_dir): shop,
shop_warehouse, hr, social, police, episodes, payloads, retail, activity and
catalog."""
