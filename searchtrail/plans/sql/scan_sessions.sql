SELECT * FROM web_sessions
