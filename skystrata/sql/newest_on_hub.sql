-- Each flight's newest usable message.
SELECT * FROM usable_hub_events
QUALIFY row_number() OVER (PARTITION BY flight ORDER BY recency DESC) = 1
