"""fieldveil: anonymize chosen fields of chosen users' records in large nested event data, on Spark.

Given events, a source of user ids and a list of field paths, it flags the
events of those users and replaces each listed value by one of the same type
(a SHA-256 digest for text, a keyed random value for numbers and booleans,
recursively through arrays, structs, maps and JSON text), leaving every other
value as it was.
"""

from fieldveil.operators.paths import normalize_paths, resolve_paths
from fieldveil.operators.rewrite import anonymize_fields
from fieldveil.operators.subjects import flag_subjects, subject_ids
from fieldveil.plans.job import JobSpec, anonymize, run_job

__all__ = ["JobSpec", "anonymize", "anonymize_fields", "flag_subjects", "normalize_paths", "resolve_paths",
           "run_job", "subject_ids"]
