"""What workers keep between tasks."""

import gc
import weakref

from tokenizers import Tokenizer, models

from fleetzones.llm.tokens import word_encoder
from fleetzones.llm.toxicity import _count_grams


def test_encoder_goes_before_ngrams_are_counted():
    definition = Tokenizer(models.WordLevel({"a": 0}, unk_token="a")).to_str()
    assert word_encoder(definition) is word_encoder(definition)
    encoder = weakref.ref(word_encoder(definition))
    assert not list(_count_grams([]))
    gc.collect()
    assert encoder() is None
