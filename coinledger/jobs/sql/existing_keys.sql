SELECT DISTINCT id, date FROM daily_facts
