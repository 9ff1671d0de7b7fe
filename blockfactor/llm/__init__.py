"""Preparation of text corpora for language-model training.

Quality rules, near-duplicate removal, benchmark decontamination, source
mixing, token files, chat formatting, URL filters, secret scans and a byte
language model, all over plain tables of documents.
"""
