SELECT DISTINCT * FROM listen_log
