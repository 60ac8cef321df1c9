"""Default parameters shared by the corpus reports and the corpus pipeline."""

import os
from dataclasses import replace
from pathlib import Path

from feverline.llm.mixing import MixConfig
from feverline.llm.url_filter import UrlRule

SHINGLE_WORDS = 4
MAX_DIFFERING_BITS = 4
MIN_REPEAT_BYTES = 400
MIN_REPEAT_WORDS = 51

QUANTIZATION_SCALE = 256
QUERY_SAMPLE_INTERVAL = 50
NUM_NEIGHBOURS = 5

END_OF_DOCUMENT = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

# Source numbers by domain. Corpus sources are named src0, src1 and so on.
SOURCE_NUMBERS = {"web": range(10), "forums": range(10, 15), "books": range(15, 20)}

# The token budget equals the corpus size. Underrepresented leaves are upsampled up to two epochs.
TRAINING_MIX = MixConfig(
    domain_of={
        f"src{n}": domain for domain, numbers in SOURCE_NUMBERS.items() for n in numbers
    },
    domains={"web": 5, "forums": 2, "books": 3},
    languages={"en": 4, "de": 1.5, "fr": 1.5, "es": 1},
    sources={"src0": 4},
    max_epochs=2,
)

# The same weights for a deduplicated corpus, capped at one epoch to avoid reintroducing duplicates.
SINGLE_EPOCH_MIX = replace(TRAINING_MIX, share=0.9, max_epochs=1)


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError("give the tokenizers' folder, or name it in TOKENIZER_DIR")
    return str(Path(tokenizer_dir, name))
