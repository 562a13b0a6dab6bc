"""Preparation of language-model training data: de-duplication, extraction,
formatting, decontamination, packing, token files, web archives and quality."""
