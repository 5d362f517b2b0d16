"""Text corpus preparation for language-model training.

Each module provides one DataFrame operator; ``jobs`` applies them to a directory of tables. The
rest of the library does not depend on this package.
"""
