"""Jobs: one per report or table, taking a session and the folder of raw tables; curated tables and suites."""
