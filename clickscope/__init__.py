"""clickscope: clickstream analytics on Spark DataFrames and Structured Streaming.

The library turns shopping-site behaviour logs into typed DataFrames and answers
the questions an online shop asks of them: which items trend over a sliding hour,
how many distinct visitors each hour sees, which users reach a daily activity
threshold, and how active each user was per day. Every operator is a function
from DataFrame to DataFrame; the jobs in ``clickscope.plans`` compose them over
stored tables and the jobs in ``clickscope.streaming`` over live file streams.
"""

__all__ = ["session", "schemas"]
