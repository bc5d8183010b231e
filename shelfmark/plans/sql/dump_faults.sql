WITH {{dump}}
FROM fault
