"""Read and write WARC web archives (ISO 28500), and derive metadata and text records from them.

A DataFrame of records has `headers`, an ordered array of (name, value), and `block`, the content.

    write_warc(derive_records(read_warc(spark, input_path)), output_path)
"""
