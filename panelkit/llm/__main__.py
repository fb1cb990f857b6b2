"""The command line of the corpus jobs: ``python -m panelkit.llm``."""

from panelkit.cli import main
from panelkit.llm import queries

JOBS = {
    job.__name__: job
    for job in (
        queries.license_report,
        queries.document_fingerprints,
        queries.toxicity_scores,
        queries.near_duplicate_groups,
        queries.repeated_passages,
        queries.source_mix,
        queries.balanced_shards,
        queries.token_file_round_trip,
        queries.packed_sequences,
        queries.embedding_neighbours,
        queries.url_verdicts,
        queries.infilling_round_trip,
        queries.spelling_variants,
    )
}

if __name__ == "__main__":
    main(available=JOBS)
