"""Test inputs and slow but simple reference implementations of the queries."""
