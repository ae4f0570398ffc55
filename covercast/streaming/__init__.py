"""Streaming jobs that update results incrementally as visits, bookings and corrections arrive.

Late data must never be dropped, so the jobs cannot use watermarks, and without them Spark's state
store would grow unbounded on the executors. State is kept in the stored table instead. Each
micro-batch writes only the rows it changes, and the table commits the batch id with them. A job
restarted on the same folder resumes where it stopped.
"""
