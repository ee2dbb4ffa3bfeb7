SELECT report_name, row_count, headline::DOUBLE AS headline
FROM (
    SELECT 'top_carriers_by_delay', count(*), max(avg_delay_minutes)
    FROM top_carriers_by_delay
    UNION ALL
    SELECT 'top_routes_by_volume', count(*), max(flight_count)
    FROM top_routes_by_volume
    UNION ALL
    SELECT 'weekday_delay_pattern', count(*), max(avg_dep_delay_minutes)
    FROM weekday_delay_pattern
    UNION ALL
    SELECT 'route_cancellation_rates', count(*), max(cancellation_rate_pct)
    FROM route_cancellation_rates
    UNION ALL
    SELECT 'route_running_cancellations', count(*), max(cumulative_cancelled)
    FROM route_running_cancellations
    UNION ALL
    SELECT 'delay_cause_shares', count(*), max(pct_of_total_delay)
    FROM delay_cause_shares
    UNION ALL
    SELECT 'route_top_delay_tiers', count(*), max(dep_delay_minutes)
    FROM route_top_delay_tiers
    UNION ALL
    SELECT 'route_delay_jumps', count(*), max(delay_change)
    FROM route_delay_jumps
    UNION ALL
    SELECT 'routes_worse_than_network', count(*), max(minutes_worse_than_network)
    FROM routes_worse_than_network
    UNION ALL
    SELECT 'distance_cohorts', count(*), max(on_time_rate_pct)
    FROM distance_cohorts
) AS reports(report_name, row_count, headline)
