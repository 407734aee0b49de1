"""Run a corpus job from the command line."""

from almoner.cli import main
from almoner.llm import queries

JOBS = (
    queries.document_languages,
    queries.document_licenses,
    queries.frequent_line_removal,
    queries.near_duplicate_groups,
    queries.repeated_span_removal,
    queries.benchmark_contamination,
    queries.tokens_by_context_limit,
    queries.packed_pieces,
    queries.nearest_embeddings,
    queries.warc_round_trip,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
