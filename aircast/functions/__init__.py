"""Column-level functions: built-in Spark expressions only, so they stay in
whole-stage code generation and never leave the JVM."""

from aircast.functions.scalars import *
