from tests.shipping import get_unpickling_error
from widescore.llm.decontamination import BloomFilter
from widescore.llm.fertility import Tokenizer
from widescore.llm.language_id import LanguageIdentifier
from widescore.llm.minhash import CirculantMinHash
from widescore.llm.piece_vocabulary import PieceVocabulary
from widescore.llm.quality_classifier import QualityClassifier
from widescore.llm.toxicity import ToxicityScorer


def test_classes_unpickle_without_package_on_executors():
    model_classes = LanguageIdentifier, QualityClassifier, ToxicityScorer
    assert (
        get_unpickling_error(
            *model_classes, BloomFilter, CirculantMinHash, PieceVocabulary, Tokenizer
        )
        is None
    )
