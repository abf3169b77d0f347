"""Production settings shared by the predefined queries and the corpus pipeline."""

import os
from dataclasses import replace

from tickloom.llm.mixing import MixtureConfig

QUALITY_OPTIONS = {"veto_toxic": True}

SIMHASH_OPTIONS = {"shingle_words": 3, "max_distance": 3}

URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

# Keywords found in the URLs of gambling, drug, adult, loan, piracy and advertising sites.
URL_SEEDS = """
    bets betting casino casinos gambling jackpot poker roulette cialis pills viagra adult escorts porn xxx payday
    keygen warez ads adserver spam
""".split()

# The token budget equals the corpus size. Curated sources and smaller languages are upsampled for up to three epochs.
REPEATING_MIXTURE = MixtureConfig(
    domain_sources={
        "wiki": ["src1", "src2", "src3"],
        "books": ["src4", "src5", "src6", "src7"],
    },
    default_domain="web",
    domain_weights={"web": 5, "wiki": 3, "books": 2},
    language_weights={"en": 4, "de": 2, "es": 2, "fr": 2},
    budget_share=1.0,
    max_epochs=3,
)

# The same weights, with each document sampled at most once.
SINGLE_PASS_MIXTURE = replace(REPEATING_MIXTURE, budget_share=0.8, max_epochs=1)

EOS_TOKEN_ID = 1


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the path of the word-level BPE tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
