"""Registry mapping each streaming job name to its input table and start function."""

from scorebook.streaming import envelopes, loads, responses

STREAM_JOBS = {
    "clean": ("match_envelopes", envelopes.start_cleaning),
    "current": ("match_envelopes", envelopes.start_current_matches),
    "alerts": ("match_envelopes", envelopes.start_result_alerts),
    "volume": ("match_envelopes", envelopes.start_volume_monitor),
    "leagues": ("raw_matches", loads.start_league_tables),
    "dedup": ("raw_matches", loads.start_deduplication),
    "outages": ("api_responses", responses.start_outage_tracking),
    "recoveries": ("api_responses", responses.start_recovery_tracking),
}
