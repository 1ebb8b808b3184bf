SELECT * FROM (VALUES ('staging_events', 0::BIGINT), ('staging_songs', 0::BIGINT), ('quarantine', 0::BIGINT),
    ('songplays', 0::BIGINT), ('users', 0::BIGINT), ('songs', 0::BIGINT), ('artists', 0::BIGINT), ('time', 0::BIGINT))
    AS t(table_name, row_count)
