"""Command-line entry point for the corpus jobs."""

from foldwise.cli import main
from foldwise.llm import jobs

if __name__ == "__main__":
    main(
        jobs=(
            jobs.url_filter,
            jobs.quality_rules,
            jobs.toxicity,
            jobs.secret_scan,
            jobs.line_dedup,
            jobs.simhash_dedup,
            jobs.decontamination,
            jobs.token_files,
            jobs.sequence_packing,
            jobs.sharding,
            jobs.byte_pair_round_trip,
            jobs.conversation_trie,
            jobs.hard_negatives,
        )
    )
