"""DataFrame transformations that are independent of any source or sink.

Most are lazy. The exceptions are those that materialise a reused intermediate result to scratch storage
and those that detect hot keys before salting a join.
"""
