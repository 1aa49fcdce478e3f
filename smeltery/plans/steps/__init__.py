"""Individual pipeline steps exposed as jobs, for inspecting the effect of one rule on a whole table.

They call the same functions as the layers and show each rule's input alongside its output.
"""
