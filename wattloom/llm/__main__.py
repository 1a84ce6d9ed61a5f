"""The corpus queries as subcommands of ``python -m wattloom.llm``."""

from wattloom.cli import main
from wattloom.llm import queries

QUERIES = [
    queries.near_duplicate_groups,
    queries.document_languages,
    queries.document_fingerprints,
    queries.document_token_counts,
    queries.toxicity_scores,
    queries.texts_without_repeats,
    queries.similar_embeddings,
    queries.sampled_pieces,
    queries.source_mix,
    queries.text_likelihoods,
]

if __name__ == "__main__":
    main(functions={query.__name__.replace("_", "-"): query for query in QUERIES})
