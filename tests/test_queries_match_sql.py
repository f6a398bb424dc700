"""Check exact queries against their DuckDB reference SQL on typical, edge-case and empty tables."""

import pytest

from tablekit.plans import (
    files,
    logins,
    messages,
    order_streams,
    scores,
    tags,
    word_streams,
)
from tests.support import assert_matches_sql

BATCH_QUERIES = {
    files.folder_word_count: files.FOLDER_WORD_COUNT_SQL,
    files.text_line_offsets: files.TEXT_LINE_OFFSETS_SQL,
    files.text_files_compacted: files.TEXT_FILES_COMPACTED_SQL,
    files.comma_fields: files.COMMA_FIELDS_SQL,
    files.file_rule_grid: files.FILE_RULE_GRID_SQL,
    files.word_file_index: files.WORD_FILE_INDEX_SQL,
    messages.messages_per_user: messages.MESSAGES_PER_USER_SQL,
    messages.words_ranked: messages.WORDS_RANKED_SQL,
    messages.message_rule_scores: messages.MESSAGE_RULE_SCORES_SQL,
    messages.word_counts_merge: messages.WORD_COUNTS_MERGE_SQL,
    messages.top_allowed_words: messages.TOP_ALLOWED_WORDS_SQL,
    messages.topics_union: messages.TOPICS_UNION_SQL,
    messages.topic_partition_profile: messages.TOPIC_PARTITION_PROFILE_SQL,
    messages.orders_by_age: messages.ORDERS_BY_AGE_SQL,
    messages.top_buyers: messages.TOP_BUYERS_SQL,
    scores.scores_doubled: scores.SCORES_DOUBLED_SQL,
    scores.scores_shared_factor: scores.SCORES_SHARED_FACTOR_SQL,
    scores.score_summary: scores.SCORE_SUMMARY_SQL,
    scores.score_slice_tags: scores.SCORE_SLICE_TAGS_SQL,
    scores.score_parity_groups: scores.SCORE_PARITY_GROUPS_SQL,
    scores.low_score_parity_members: scores.LOW_SCORE_PARITY_MEMBERS_SQL,
    scores.score_sum_by_user: scores.SCORE_SUM_BY_USER_SQL,
    scores.score_mean_by_user: scores.SCORE_MEAN_BY_USER_SQL,
    scores.score_daily_best_sum: scores.SCORE_DAILY_BEST_SUM_SQL,
    scores.score_streaks_by_user: scores.SCORE_STREAKS_BY_USER_SQL,
    tags.tags_suffixed: tags.TAGS_SUFFIXED_SQL,
    tags.distinct_user_tags: tags.DISTINCT_USER_TAGS_SQL,
    tags.tags_sorted_by_user: tags.TAGS_SORTED_BY_USER_SQL,
    tags.tags_by_user: tags.TAGS_BY_USER_SQL,
    tags.tag_pages_by_user: tags.TAG_PAGES_BY_USER_SQL,
    tags.tags_concat_by_user: tags.TAGS_CONCAT_BY_USER_SQL,
    tags.tags_join_scores: tags.TAGS_JOIN_SCORES_SQL,
    tags.tags_cogroup_scores: tags.TAGS_COGROUP_SCORES_SQL,
    tags.tag_weights: tags.TAG_WEIGHTS_SQL,
    tags.average_age_by_tag: tags.AVERAGE_AGE_BY_TAG_SQL,
    logins.ipv4_to_number: logins.IPV4_TO_NUMBER_SQL,
    logins.login_zones: logins.LOGIN_ZONES_SQL,
    logins.zone_daily_logins: logins.ZONE_DAILY_LOGINS_SQL,
    logins.orders_by_login_zone: logins.ORDERS_BY_LOGIN_ZONE_SQL,
    logins.subnet_logins: logins.SUBNET_LOGINS_SQL,
}
# The recovery tests cover these jobs on the edge-case tables, with a simulated crash.
STREAM_QUERIES = {
    word_streams.stream_running_word_count: word_streams.RUNNING_WORD_COUNT_SQL,
    word_streams.stream_windowed_word_state: word_streams.WINDOWED_WORD_STATE_SQL,
    word_streams.stream_window_state_history: word_streams.WINDOW_STATE_HISTORY_SQL,
    word_streams.stream_batch_word_counts: word_streams.INTERVAL_WORD_COUNTS_SQL,
    word_streams.stream_window_word_counts: word_streams.WINDOW_WORD_COUNTS_SQL,
    word_streams.stream_top_words: word_streams.TOP_WORDS_SQL,
    word_streams.stream_denylist_windows: word_streams.ALLOWED_WORD_WINDOWS_SQL,
    word_streams.stream_event_time_windows: word_streams.EVENT_TIME_WINDOWS_SQL,
    word_streams.stream_windows_late_cutoff: word_streams.CLOSING_WINDOWS_SQL,
    word_streams.stream_late_messages: word_streams.LATE_MESSAGES_SQL,
    word_streams.stream_denied_messages: word_streams.DENIED_MESSAGES_SQL,
    word_streams.stream_clean_messages: word_streams.CLEAN_MESSAGES_SQL,
    word_streams.stream_user_sessions: word_streams.USER_SESSIONS_SQL,
    word_streams.stream_user_rule_scores: word_streams.SENDER_SCORES_SQL,
    word_streams.stream_topic_archive: word_streams.TOPIC_ARCHIVE_SQL,
    order_streams.order_total_stream: order_streams.ORDER_COUNTERS_SQL,
    order_streams.order_total_recovery: order_streams.PARTITION_TOTALS_SQL,
    order_streams.order_batch_ledger: order_streams.ORDER_LEDGER_SQL,
    order_streams.order_rejects: order_streams.ORDER_REJECTS_SQL,
    order_streams.order_window_totals: order_streams.ORDER_WINDOW_TOTALS_SQL,
    order_streams.order_totals_by_user: order_streams.USER_ORDER_TOTALS_SQL,
    order_streams.stream_order_balances: order_streams.ORDER_BALANCES_SQL,
    order_streams.stream_orders_join_messages: order_streams.ORDERS_WITH_MESSAGES_SQL,
}


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("query", BATCH_QUERIES)
def test_batch_query_matches_sql(spark, request, query, tables):
    input_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, input_dir), input_dir, BATCH_QUERIES[query])


@pytest.mark.parametrize("tables", ["data_dir", "empty_dir"])
@pytest.mark.parametrize("query", STREAM_QUERIES)
def test_stream_query_matches_sql(spark, request, query, tables):
    input_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, input_dir), input_dir, STREAM_QUERIES[query])
