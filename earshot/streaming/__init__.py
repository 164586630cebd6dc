"""Jobs that keep tables current as the files of a listening log arrive.

Each job takes a session and the folder of the log, works through the files that have arrived, and
returns its stored table. Run again with the same ``output``, it takes only the new files. With
``interval`` it keeps running and looks for files that often.

There are no watermarks, because a listen counts however late it comes.
"""
