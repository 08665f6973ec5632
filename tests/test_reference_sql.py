"""Each query against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same, duck_rows
from fieldveil.plans import audits, erasure, inplace, outputs, raw, subjects, versioned

CASES = [
    (subjects.subject_set, subjects.SUBJECT_SET_SQL),
    (subjects.subject_non_null, subjects.SUBJECT_NON_NULL_SQL),
    (subjects.join_same_key, subjects.JOIN_SAME_KEY_SQL),
    (subjects.join_different_keys, subjects.JOIN_DIFFERENT_KEYS_SQL),
    (subjects.subject_events_semi, subjects.SUBJECT_EVENTS_SEMI_SQL),
    (subjects.non_subject_events_anti, subjects.NON_SUBJECT_EVENTS_ANTI_SQL),
    (subjects.subjects_without_events, subjects.SUBJECTS_WITHOUT_EVENTS_SQL),
    (subjects.subject_event_coverage, subjects.SUBJECT_EVENT_COVERAGE_SQL),
    (erasure.anonymize_events, erasure.ANONYMIZE_EVENTS_SQL),
    (erasure.anonymize_closed_accounts, erasure.ANONYMIZE_CLOSED_ACCOUNTS_SQL),
    (erasure.anonymize_all_subjects, erasure.ANONYMIZE_ALL_SUBJECTS_SQL),
    (erasure.anonymize_unmatched_null, erasure.ANONYMIZE_UNMATCHED_NULL_SQL),
    (erasure.anonymize_skip_falsy_nested, erasure.ANONYMIZE_SKIP_FALSY_NESTED_SQL),
    (erasure.anonymize_with_user_id, erasure.ANONYMIZE_WITH_USER_ID_SQL),
    (erasure.erase_resolved_requests, erasure.ERASE_RESOLVED_REQUESTS_SQL),
    (erasure.anonymize_array_of_structs, erasure.ANONYMIZE_ARRAY_OF_STRUCTS_SQL),
    (erasure.anonymize_deep_path, erasure.ANONYMIZE_DEEP_PATH_SQL),
    (erasure.project_flat_paths, erasure.PROJECT_PATHS_SQL),
    (erasure.preview_target_examples, erasure.PREVIEW_EXAMPLES_SQL),
    (erasure.hash_email, erasure.ANONYMIZE_STRING_SQL),
    (erasure.draw_confidence_scores, erasure.ANONYMIZE_FLOAT_SQL),
    (erasure.draw_attempts, erasure.ANONYMIZE_INTEGER_SQL),
    (erasure.draw_user_initiated, erasure.ANONYMIZE_BOOLEAN_SQL),
    (erasure.hash_languages, erasure.ANONYMIZE_ARRAY_SQL),
    (erasure.hash_card, erasure.ANONYMIZE_STRUCT_SQL),
    (erasure.hash_attributes, erasure.ANONYMIZE_MAP_SQL),
    (audits.run_report, audits.RUN_REPORT_SQL),
    (audits.erasure_audit, audits.ERASURE_AUDIT_SQL),
    (audits.affected_partitions, audits.AFFECTED_PARTITIONS_SQL),
    (audits.late_arrivals_by_day, audits.LATE_ARRIVALS_BY_DAY_SQL),
    (audits.hot_user_report, audits.HOT_USER_REPORT_SQL),
    (audits.requests_normalization_report, audits.REQUESTS_NORMALIZATION_REPORT_SQL),
    (audits.match_requests_by_email, audits.MATCH_REQUESTS_BY_EMAIL_SQL),
    (audits.field_rule_check, audits.VALIDATE_FIELD_RULES_SQL),
    (raw.scan_json_multiline, raw.SCAN_JSON_MULTILINE_SQL),
    (raw.quarantine_malformed_documents, raw.QUARANTINE_MALFORMED_DOCUMENTS_SQL),
    (raw.scan_json_lines, raw.SCAN_JSON_LINES_SQL),
    (raw.quarantine_malformed_lines, raw.QUARANTINE_MALFORMED_LINES_SQL),
    (raw.convert_json_lines_to_parquet, raw.CONVERT_JSON_LINES_TO_PARQUET_SQL),
    (raw.source_file_summary, raw.SOURCE_FILE_SUMMARY_SQL),
    (subjects.subject_sample, subjects.SUBJECT_SAMPLE_SQL),
    (outputs.anonymize_to_parquet, outputs.ANONYMIZE_TO_PARQUET_SQL),
    (outputs.convert_parquet_to_json_lines, outputs.CONVERT_PARQUET_TO_JSON_LINES_SQL),
    (outputs.anonymize_time_partitioned, outputs.ANONYMIZE_TIME_PARTITIONED_SQL),
    (outputs.read_partition_range, outputs.READ_PARTITION_RANGE_SQL),
    (versioned.monthly_erasure, versioned.MONTHLY_ERASURE_SQL),
    (inplace.resume_after_stop, inplace.RESUME_AFTER_STOP_SQL),
    (raw.anonymize_json_lines, raw.ANONYMIZE_JSON_LINES_SQL),
    (audits.residual_pii_scan, audits.RESIDUAL_PII_SCAN_SQL),
    (raw.anonymize_json_documents, raw.ANONYMIZE_JSON_DOCUMENTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, query, sql, scale):
    data_dir = f"{data_root}/{scale}"
    assert_same(query(spark, data_dir), duck_rows(data_dir, sql))
