"""Readers and writers: bronze tables, CSV feed landing, event line decoding, the warehouse."""
