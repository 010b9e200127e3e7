SELECT unnest(['Fetch Wait Time', 'Shuffle Write Time', 'Result Serialization Time']) AS bucket,
       'Task Overhead Time' AS folded
