"""Operators that prepare text corpora for training language models.

Each module holds one operator; ``hashing``, ``pieces`` and ``work`` are shared helpers and
``queries`` applies the operators to a folder of tables.  Nothing outside this package
imports it.

Rules that hold for every operator unless its docstring says otherwise:

* a null ``text`` counts as an empty text, an empty table gives an empty result;
* columns other than the ones an operator names are ignored, whatever they are called;
* ``doc_id`` identifies a document.  Rows that repeat one are each kept and each get a
  result.  A null id sorts before all others.
"""
