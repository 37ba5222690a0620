"""Jobs that prepare text corpora for language-model training.

Each module holds one operator, its general interface, and the named job that
applies it to a folder of tables.
"""
