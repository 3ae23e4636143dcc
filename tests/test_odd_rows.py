"""Every job with a SQL statement, run on the small tables with odd rows
(NULLs, repeated rows, repeated keys)."""

import os

import pytest

from quarry.plans import moderation as M
from quarry.plans import products as P
from quarry.plans import routes as R
from tests.helpers import assert_same

CASES = [
    (P, "rating_report", P.RATING_REPORT_SQL),
    (P, "category_report", P.CATEGORY_REPORT_SQL),
    (P, "related_price_report", P.RELATED_PRICE_REPORT_SQL),
    (P, "product_sales_category", P.PRODUCT_SALES_CATEGORY_SQL),
    (P, "related_item_edges", P.RELATED_ITEM_EDGES_SQL),
    (P, "related_item_popularity", P.RELATED_ITEM_POPULARITY_SQL),
    (P, "related_two_hop", P.RELATED_TWO_HOP_SQL),
    (P, "dangling_related_ids", P.DANGLING_RELATED_IDS_SQL),
    (P, "orphan_reviews", P.ORPHAN_REVIEWS_SQL),
    (P, "rating_counts", P.RATING_COUNTS_SQL),
    (P, "category_rating_summary", P.CATEGORY_RATING_SUMMARY_SQL),
    (P, "reviewer_activity", P.REVIEWER_ACTIVITY_SQL),
    (P, "related_reciprocity", P.RELATED_RECIPROCITY_SQL),
    (P, "complaint_words", P.COMPLAINT_WORDS_SQL),
    (P, "title_vocabulary", P.TITLE_VOCABULARY_SQL),
    (R, "route_max_time", R.ROUTE_MAX_TIME_SQL),
    (R, "longest_flights", R.LONGEST_FLIGHTS_SQL),
    (R, "short_haul_origins", R.SHORT_HAUL_ORIGINS_SQL),
    (R, "short_flight_percent", R.SHORT_FLIGHT_PERCENT_SQL),
    (R, "one_stop_destinations", R.ONE_STOP_DESTINATIONS_SQL),
    (R, "departures", R.DEPARTURES_SQL),
    (R, "city_pair_flights", R.CITY_PAIR_FLIGHTS_SQL),
    (R, "route_pair_stats", R.ROUTE_PAIR_STATS_SQL),
    (R, "all_origin_one_stop", R.ALL_ORIGIN_ONE_STOP_SQL),
    (R, "hub_min_legs", R.HUB_MIN_LEGS_SQL),
    (R, "carrier_route_stats", R.CARRIER_ROUTE_STATS_SQL),
    (R, "flight_day_summary", R.FLIGHT_DAY_SUMMARY_SQL),
    (R, "carrier_delay_ranking", R.CARRIER_DELAY_RANKING_SQL),
    (M, "message_flags", M.MESSAGE_FLAGS_SQL),
    (M, "message_term_hits", M.MESSAGE_TERM_HITS_SQL),
    (M, "deletions", M.DELETIONS_SQL),
    (M, "batch_offences", M.BATCH_OFFENCES_SQL),
    (M, "warning_digest", M.WARNING_DIGEST_SQL),
    (M, "room_moderation_summary", M.ROOM_MODERATION_SUMMARY_SQL),
    (M, "room_tick_volume", M.ROOM_TICK_VOLUME_SQL),
    (M, "alert_response_times", M.ALERT_RESPONSE_TIMES_SQL),
    (M, "room_user_escalation", M.ROOM_USER_ESCALATION_SQL),
]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_job_on_odd_rows(spark, data_root, module, name, sql):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables next to the scale folders")
    assert_same(getattr(module, name)(spark, odd), odd, sql)


def test_streams_on_odd_rows(spark, data_root, tmp_path):
    from quarry.streaming import chat as C
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables next to the scale folders")
    assert_same(C.alert_job(spark, odd, root=str(tmp_path / "a")), odd, M.ALERT_JOB_SQL)
    assert_same(C.moderation_job(spark, odd, root=str(tmp_path / "m")), odd, M.DELETIONS_SQL)
    assert_same(C.ingest_chat_stream(spark, odd, root=str(tmp_path / "i")), odd,
                C.INGEST_CHAT_STREAM_SQL)
