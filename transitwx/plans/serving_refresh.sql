-- Every processed row with the instant of its feed time.
SELECT *, to_timestamp(timestamp_unix_mta) AS formatted_ts FROM enriched
