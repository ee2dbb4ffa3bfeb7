SELECT origin_code, dest_code, count(*) AS flights FROM known_delays GROUP BY ALL
