"""Jobs that prepare text corpora for language-model training.

De-duplication, personal data, toxicity, token counts, packing, page text, document
fingerprints, sub-word encoding and vector search, each as a function over DataFrames.
"""
