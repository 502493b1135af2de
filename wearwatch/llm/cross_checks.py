"""Independent DuckDB reference SQL for the corpus queries, run against views named after the tables."""

from importlib import resources


def _read(name: str) -> str:
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")


# These cover every column of the query of the same name.
RULE_VERDICTS = _read("rule_verdicts")
NEAR_DUPLICATE_GROUPS = _read("near_duplicate_groups")
BENCHMARK_OVERLAP = _read("benchmark_overlap")
ARCHIVED_PAGES = _read("archived_pages")

# These omit columns that depend on sampling, a trained model or entropy. The unigram query needs a ``crc32`` function.
MIX_TARGETS = _read("mix_targets")
UNIGRAM_SCORES = _read("unigram_scores")
KNOWN_SECRETS = _read("known_secrets")
