"""Run a corpus job from the command line: ``python -m sedge.llm --help``."""

from sedge.cli import main
from sedge.llm import queries

JOBS = (
    queries.toxicity_scores,
    queries.near_duplicate_documents,
    queries.secret_report,
    queries.licence_report,
    queries.source_mix,
    queries.document_shards,
    queries.stored_tokens,
    queries.packed_sequences,
    queries.near_duplicate_embeddings,
    queries.nearest_neighbours,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
