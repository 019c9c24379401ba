WITH $timed
SELECT id, strftime(COLUMNS('_utc'), '%Y-%m-%d %H:%M:%S') FROM timed
