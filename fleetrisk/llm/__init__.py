"""Text corpus preprocessing for language model training.

``repetition``     repetition-based quality filters
``secret_scan``    credential detection, using owner counts to distinguish live secrets from copied examples
``vector_search``  exact top-k search by inner product
``mixing``         mixing sources to target weights in fixed-length blocks
``language``       language identification
``token_counts``   unigram token counts
``piece_codec``    SentencePiece encoding and decoding
``simhash``        near-duplicate detection
``personal_data``  detection and redaction of PII and the terms that reveal it
``licenses``       licence notice detection
``jobs``           jobs that run each operator on a data folder
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
